"""Raw data sources: feed definitions, landing folders and message topics."""
