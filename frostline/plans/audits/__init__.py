"""Model audits: gaps in the lookup tables, inconsistent container ids and conflicting rules."""
