"""Jobs that query or repair the version history stored in satellites."""
