"""End-to-end jobs and ready-made plans over a folder of retail tables."""
