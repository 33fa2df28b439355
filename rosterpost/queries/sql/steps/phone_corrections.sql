SELECT row_no, c.cell_phone AS entered_phone, phone_digits AS cell_phone FROM contacts c
