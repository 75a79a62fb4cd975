"""End-to-end report plans: the four reports, their dashboard datasets and the
site's further audience, content and operations reports."""
