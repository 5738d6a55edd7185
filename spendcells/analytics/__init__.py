"""Segmentation analytics over Gold aggregates and Silver transactions."""
