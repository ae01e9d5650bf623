"""Command-line interface. Each command is a function whose parameters become its options."""
