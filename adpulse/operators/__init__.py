"""DataFrame operators: filtering, both ranking models, changes, serving lookups, statistics and audits."""
