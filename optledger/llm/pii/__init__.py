"""PII pseudonymization: replace personal data with synthetic values of the same type so the text stays natural."""
