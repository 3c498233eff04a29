"""Writers that publish an output only once it is complete."""
