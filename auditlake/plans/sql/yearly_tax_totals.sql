SELECT * FROM yearly_tax
