"""Column expressions: Extended JSON decoding, contact lookups, change envelopes."""
