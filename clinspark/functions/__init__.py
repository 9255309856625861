"""Column expressions: time parsing, durations, exact rounding, tokens and type guessing."""
