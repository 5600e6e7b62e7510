"""Data quality audits for issues masked by lenient cleaning, weak keys and at-least-once loads."""
