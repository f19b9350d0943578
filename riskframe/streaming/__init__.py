"""Jobs that follow the uploads as they arrive."""
