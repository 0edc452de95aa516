"""Readers: the project's tables, object listings, ledgers, ticket files and gold runs."""
