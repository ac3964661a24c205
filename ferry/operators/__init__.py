"""DataFrame operators: filters, profiles, version resolution, quality checks, estimates."""
