"""Jobs that parse raw files, quarantine invalid ones and track format drift."""
