"""Plans that compose operators into the library's jobs and reports."""
