"""Convert raw lines, wide rows and typed reports into cleaned, indexed and split cases."""
