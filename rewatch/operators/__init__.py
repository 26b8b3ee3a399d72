"""Bulk operators over a :class:`rewatch.sources.catalogue.Catalogue`."""
