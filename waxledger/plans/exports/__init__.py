"""Export the catalogue to downstream systems as tables with referential integrity or as nested documents."""
