"""Jobs that write hubs, links and satellites."""
