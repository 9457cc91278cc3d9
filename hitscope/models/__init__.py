"""MLlib models that predict track popularity from audio features."""
