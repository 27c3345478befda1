SELECT f.*, label,
       if(('0x' || md5(id_parceiro_natural)[1:8])::BIGINT % 100 < 80, 'train', 'validation') AS split
FROM credit_features f JOIN credit_labels USING (id_parceiro_natural)
