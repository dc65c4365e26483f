"""Reading feature sources and spines, validating them, and exporting training sets."""
