FROM $checked_lines JOIN $current_batches USING (batch_id) JOIN $typed_cells USING (line_id)
