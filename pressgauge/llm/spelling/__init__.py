"""Group the spelling variants in a corpus under their canonical form."""
