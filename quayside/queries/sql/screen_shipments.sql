SELECT line_id, batch_id, keep_reasons, family, mission_prefix FROM $screened_lines
