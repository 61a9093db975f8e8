"""Layer jobs and reports: Bronze, Silver, Gold, checks, profiles and analyses."""
