"""Reporting layer: seventeen indicators in five themes, their key figures and the published page."""
