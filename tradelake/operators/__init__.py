"""DataFrame operators of the trade pipeline, grouped by stage."""
