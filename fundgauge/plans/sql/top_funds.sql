SELECT * EXCLUDE (preset_months) FROM preset_places WHERE preset_months = 12 AND place <= 10
