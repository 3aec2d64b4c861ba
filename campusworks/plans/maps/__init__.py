"""Locations, proximity, the road network and routing."""
