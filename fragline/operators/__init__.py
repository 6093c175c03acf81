"""DataFrame -> DataFrame steps: message decode and validity, cleaning, metrics, the
per-field merge, dashboard reports, audits and JSON encoding."""
