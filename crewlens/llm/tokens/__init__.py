"""Token ids: encoding and decoding, length statistics and storage."""
