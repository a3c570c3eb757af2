"""Plans: where tables are stored, the whole warehouse build, the catalog."""
