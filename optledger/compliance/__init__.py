"""Consent compliance: determine who may be contacted and whether past contact was permitted."""
