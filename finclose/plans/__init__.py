"""The close's dataflows, each a chain of DataFrame transformations."""
