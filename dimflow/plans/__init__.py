"""The film-ratings warehouse: staging, dimensions, fact, reports and audits."""
