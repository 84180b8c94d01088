"""Readers for landed tables, search-response pages, wire lines and panel posts."""
