"""Data quality checks for staged rows and for constraints that file storage cannot enforce."""
