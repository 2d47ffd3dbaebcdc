"""Writers: JSON Lines archives, message topics, the emission log and report files."""
