"""Reports on visitor activity on advertiser sites."""
