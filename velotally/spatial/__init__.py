"""Spatial overlays of sites, roads, routes and zones, implemented as equi-joins on grid cells."""
