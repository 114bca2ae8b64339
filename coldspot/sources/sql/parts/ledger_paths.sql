SELECT trim(path, ${white_space}) FROM file_ledger
