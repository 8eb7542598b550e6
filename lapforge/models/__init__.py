"""The warehouse's layers as pure transformations: raw text, typed laps, enriched laps and marts."""
