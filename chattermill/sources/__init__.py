"""Message sources: stored tables, landing zones and topics."""
