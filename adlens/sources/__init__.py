"""Sources: the typed ad log, raw log lines, dictionaries and geocoder answers."""
