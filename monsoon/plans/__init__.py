"""End-to-end jobs. ``catalog`` runs each of them over a folder of landed tables."""
