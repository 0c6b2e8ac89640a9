"""DataFrame operators: conforming, layout, merges, audits and staging-area reports."""
