"""CLI command implementations. Function parameters map to command-line options; see ``cli.OPTIONS``."""
