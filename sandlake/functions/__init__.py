"""Column expressions: base64 and UTF-8, strict JSON objects, points grammars, UTC days, tiers."""
