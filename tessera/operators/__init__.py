"""Table-to-table jobs: log cleaning, relational reports, member cleaning,
keyed-cell tables, review text and stored pages."""
