"""DataFrame operators: archive expansion, strict decoding, cuts and audits."""
