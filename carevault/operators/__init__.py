"""DataFrame-to-DataFrame operators: quality, protection, reports, access and audit."""
