"""PII detection using strict regexes for standard formats and a character-level BiLSTM-CRF for the rest."""
