"""Read-only reports on stored ads and raw payloads in the landing zone."""
