"""Consumer group labels assigned during normalization. Downstream systems match on these exact strings."""

PRIVACY_REQUEST = "CCPA"
DO_NOT_CALL_PREFIX = "DNC_"
TEXTING_DEFAULT = "JOURNEY"
PROFILE_DEFAULT = "HELLO_PROFILES"
LOAN_SERVICE = "OFSLL"
UNKNOWN_SHORTCODE = "UNKNOWN SHORTCODE"
