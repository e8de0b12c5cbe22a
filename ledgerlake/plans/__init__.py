"""The bank's tables: silver entities, canonical cases, read models, marts, privacy, quality, releases."""
