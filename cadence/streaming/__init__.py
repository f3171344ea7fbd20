"""File-triggered jobs that keep stored results current as new feed files arrive."""
