"""Render chart data as JSON documents for the web and mobile clients."""
