"""Where data comes from and where it goes: landed tables, API payloads, presets, sinks."""
