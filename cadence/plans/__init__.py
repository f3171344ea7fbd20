"""Jobs that compose operators with storage: daily charts, backfills, archive builds and loads."""
