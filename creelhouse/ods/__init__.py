"""The operational data store (ODS): ten flat tables loaded from the nested source records."""
