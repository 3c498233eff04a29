"""Audience reports. An audience is the set of users with a given rule or group id."""
