"""Readers: mailbox and sidecar listings, MIME and document decoding, masters, CSV exports."""
