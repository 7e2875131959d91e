"""Generic DataFrame operators, independent of the site's schema."""
