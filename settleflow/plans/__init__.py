"""The warehouse jobs, from staging to marts."""
