"""Reusable table operators: de-duplication, keyed inserts, serial ids,
optional lookups, ordered limits and seeded sampling."""
